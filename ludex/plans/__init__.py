"""Jobs: each module builds DataFrame plans for one area of the app.

Core functions take DataFrames and parameters and return a DataFrame; the
``*_job(spark, data_dir)`` functions load the store's tables from
``data_dir`` and run the core function over them.
"""
