"""The jobs, one module per workload. Each public job takes (spark, root),
reads the tables it needs from ``root`` and returns a DataFrame; the
DataFrame -> DataFrame functions beside it hold the logic and take their
parameters as arguments."""
