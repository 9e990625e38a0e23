"""Jobs composed from operators: producer runs, maintenance, typed outputs."""
