"""Reports on stage metrics from past Spark runs."""
