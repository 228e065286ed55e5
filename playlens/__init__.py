"""playlens: engagement analytics for media playback and portal click streams on Apache Spark.

The library turns raw player beacons (play, pause, resume, ended) into watch
segments, sessions and one engagement row per user and video, and offers
reports, data-quality checks, incremental and streaming refresh, and
privacy-aware click and download analytics for an intranet portal.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can prune, push down and plan it.
Only the modules in :mod:`playlens.plans` and :mod:`playlens.streaming` write
data or start queries.
"""

from playlens.rules import Rules

__all__ = ["Rules"]
__version__ = "0.1.0"
