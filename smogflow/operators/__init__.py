"""DataFrame operators shared by the jobs: record identity, decoding,
windows, late-data replay, changelog handling and rankings."""
