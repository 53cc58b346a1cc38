"""Plan-level building blocks: distributed numbering and prefix scans, and
the (spark, location) jobs that wire tables to operators."""
