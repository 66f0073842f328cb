"""callscope: Spark analytics for model-serving call logs.

The package prices and enriches individual inference calls, rolls them up into
daily, per-customer and per-use-case curated tables, and reports on them.
Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own column functions, so Catalyst can prune, push down and fuse it.
"""

__version__ = "0.1.0"
