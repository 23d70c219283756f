"""Models trained on sales data. Like reports, each is a function of ``(spark, source)``."""
