"""Reading, conforming and writing the attribution tables."""
