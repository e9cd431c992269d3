"""DataFrame-to-DataFrame operators: events, baseline, scripts, runs, checks and reports."""
