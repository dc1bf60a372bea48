"""stridewise: a Spark-native activity-points engine.

Turns logs of step readings, person records, policy records and point bands
into daily activity awards. Every stage is a DataFrame transformation, so the
same code runs on a laptop session and on a large cluster; the streaming
package replays the same logic incrementally with Structured Streaming.
"""

from stridewise.config import JobConfig

__all__ = ["JobConfig"]
