"""The end-to-end jobs: the nightly refresh, backfills, and publishing behind a quality gate."""
