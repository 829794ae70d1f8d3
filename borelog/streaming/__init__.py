"""Structured Streaming jobs.

Stateless steps (decode, enrich, LAS parsing) are the batch operators applied
to a streaming DataFrame. The stateful ones run in ``foreachBatch`` and keep
their state as small tables versioned by micro-batch id under the query's
state folder, so a replayed micro-batch reads the state as it was before its
first attempt and overwrites its own output: restarts neither lose nor
duplicate rows.
"""

from borelog.streaming.runner import start_foreach, start_sink, run_to_end
