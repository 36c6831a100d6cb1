"""touchline: Spark jobs that turn nested football-statistics feeds into checked, ranked reports.

The package is organised by role:

* ``functions``  -- column expressions (text cleaning, safe ratios, rounding, JSON checks)
* ``operators``  -- reusable DataFrame -> DataFrame building blocks (dedup, rules, scoring,
  ranking, graphs, sketches, history, nearest neighbours)
* ``sources``    -- reading and writing tables, landing files and captured API responses
* ``plans``      -- the football pipeline: Bronze -> Silver -> Gold and its audit reports
* ``streaming``  -- Structured Streaming jobs that keep Bronze-derived state current
"""

from touchline.config import PipelineConfig

__all__ = ["PipelineConfig"]
