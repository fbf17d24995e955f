"""Jobs that chain operators and write their outputs, and queries of
(spark, data_dir) over a folder of input tables."""
