"""End-to-end jobs: the campaign run, its replays, and the entry points per job."""
