import os

# Limit NumPy's threads, because the tests share CPU cores with Spark tasks.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
