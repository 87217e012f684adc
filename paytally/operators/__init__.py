"""DataFrame operators: extracts, payer history, summaries, diffs and audits."""
