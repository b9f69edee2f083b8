"""tillroll: retail sales analytics on Spark.

Jobs (``tillroll.plans``) are functions of a Spark session and a folder of
Parquet tables that return lazy DataFrames; streaming jobs live in
``tillroll.streaming``. They are built from column expressions
(``tillroll.functions``), DataFrame operators (``tillroll.operators``) and
readers and writers (``tillroll.sources``). ``python -m tillroll`` runs any
job from the command line.
"""
