"""Quality checks on feature tables, audits of the sources, and drift between snapshots."""
