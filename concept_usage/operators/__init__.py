"""DataFrame-to-DataFrame operators of the report and its companions."""
