"""Structured Streaming versions of the incremental jobs.

Each module turns a streaming DataFrame into the stream of one job and starts
it with a checkpoint, so a stopped query resumes from its saved progress:

- :mod:`~voxframe.streaming.corpus`: clean arriving utterances and append them
  to the prepared corpus, each clip once;
- :mod:`~voxframe.streaming.charset`: the set of characters seen per split;
- :mod:`~voxframe.streaming.scoring`: running WER and CER per model run, with
  keys that turn out to have conflicting hypotheses taken back out;
- :mod:`~voxframe.streaming.metrics`: the evaluation history upserted per run
  and step, and each run's best results kept current.

Deduplication and per-key bookkeeping keep one state entry per distinct key.
On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so that state lives on local disk rather than executor memory.
"""
