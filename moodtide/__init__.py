"""moodtide: a PySpark engine that tracks feelings in social posts.

Posts are split into words, matched against a lexicon of terms and the
feeling each term expresses, counted per creation hour and over sliding
60-second windows every 10 seconds, and published as ranked, 0-100 scaled
snapshots ready for a word cloud.  Everything runs as DataFrame and
Structured Streaming plans; no row-at-a-time Python is on the hot path.

Sub-packages:

* ``sources``   - readers with fixed schemas (posts, raw messages, lexicon,
  weight log, subscriber feed).
* ``functions`` - column-level helpers (term normalization, calendar parts,
  scaling, shades, JSON payloads).
* ``operators`` - DataFrame -> DataFrame building blocks (matching, window
  counts, reports, the weight store, audience and lexicon analytics).
* ``plans``     - complete jobs over a folder of tables, one per report.
* ``streaming`` - the continuous ingest and report jobs.
"""

__version__ = "0.1.0"
