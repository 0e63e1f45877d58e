"""keyflow: keyed sensor-reading analytics on Spark SQL and Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame. Key, value, time
and order columns are parameters; arrival order is an explicit ``seq`` column.
"""

from keyflow.config import checkpoint_root, new_run_dir

__all__ = ["checkpoint_root", "new_run_dir"]
