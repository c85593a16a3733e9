from tests.fixtures import frames
from touchcredit.operators.labels import label_core, unify_channel_labels


def test_cores_keep_letters_and_digits_only():
    assert label_core("Afﬁliate ") == label_core("AFFILIATE") == "affiliate"
    assert label_core("Créateurs & Partenaires") == label_core("crÉateurs-partenaires") == "createurspartenaires"
    assert label_core("STRASSE") == label_core("straße") and label_core("No Ⅱ") == "noii"
    assert label_core(" - _") == ""


def test_the_most_used_spelling_wins(spark):
    # Made-up labels: ties go to the smallest by code point, and labels without a core stay apart.
    counts = {"SEO - Brand": 2, "seo brand": 3, "SEO–Brand": 1, "b": 1, "B": 1, "--": 1, " ": 2, "SEO Brand 2": 1}
    rows = [(f"{label}{i}", "u", "2026-11-01", "10:00", label, 0, 0, 0) for label, n in counts.items() for i in range(n)]
    out = {r.channel_name: (r.unified_name, r.sessions) for r in unify_channel_labels(frames(spark, sessions=rows)[0]).collect()}
    names = {"SEO - Brand": "seo brand", "SEO–Brand": "seo brand", "b": "B"}
    assert out == {label: (names.get(label, label), n) for label, n in counts.items()}


def test_cores_are_worked_out_once_for_all_uses(spark):
    rows = [("s1", "u", "2026-11-01", "10:00", "SEO", 0, 0, 0)]
    names = unify_channel_labels(frames(spark, sessions=rows)[0])
    assert "ArrowEvalPython" not in names._jdf.queryExecution().optimizedPlan().toString()
