"""moodstream: sentiment analytics for short social posts on Spark.

The library cleans and featurizes post text, trains and evaluates three-class
(neutral, positive, negative) classifiers with MLlib, ingests posts and
authors into a message topic, scores that topic with Structured Streaming,
and reports on the streaming jobs' own progress.  Every step is a DataFrame
operation, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
