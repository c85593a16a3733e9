"""The limit on parallel calls, answers that are kept, and the HTTP scorer without a network."""

import os
import pickle
import time

import pytest
from touchcredit.sources.http import HttpScorer


class Watched:
    """Leaves a file for each call while it lasts, and one line for each call ever made."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request):
        mine = f"{self.folder}/now/{request}"
        open(mine, "w").close()
        with open(f"{self.folder}/log", "a") as f:
            f.write(f"{len(os.listdir(f'{self.folder}/now'))} {request}\n")
        time.sleep(0.05)
        os.remove(mine)
        return "{}"


class FailsFirst:
    """Fails on every request's first call."""

    def __init__(self):
        self.seen = set()

    def __call__(self, request):
        if request not in self.seen:
            self.seen.add(request)
            raise ConnectionError
        return "{}"


def scorer(*answers):
    calls, script = [], iter(answers)

    def transport(url, body, headers, timeout):
        calls.append((url, body, headers, timeout))
        answer = next(script)
        if isinstance(answer, Exception):
            raise answer
        return answer

    return HttpScorer("https://scorer.invalid/v1", "made-up-key", "a b&c", transport=transport), calls


def test_the_scorer_can_be_sent_to_executors():
    assert repr(pickle.loads(pickle.dumps(HttpScorer("https://scorer.invalid", "k", "orders")))) == \
        "HttpScorer(https://scorer.invalid?conv_type_id=orders)"


def test_command_line_takes_the_dates_of_a_backfill():
    from touchcredit.__main__ import build_parser
    args = build_parser().parse_args(["reattribute-period", "--root", "r", "--start-date", "2026-11-01", "--end-date", "2026-11-30"])
    assert (args.start_date, args.end_date, args.output) == ("2026-11-01", "2026-11-30", None)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["reattribute-period", "--root", "r"])
