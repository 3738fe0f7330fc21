"""Load ready batches into the history tables, with data quality gates and an audit trail."""
