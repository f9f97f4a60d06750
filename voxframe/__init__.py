"""voxframe: speech-corpus preparation and recogniser evaluation on Spark DataFrames.

The library turns a crowd-sourced speech corpus (one row per recorded clip) into
model-ready data and scores recogniser output, entirely as Spark jobs:

* ``voxframe.functions`` -- ``Column -> Column`` expressions: text normalisation
  profiles, label encoding, CTC decoding, edit-distance scoring.
* ``voxframe.operators`` -- ``DataFrame -> DataFrame`` operators: deduplication,
  filters, character inventories, vocabularies, batching, sampling, audio
  decoding and features, CTC loss, inference, data-parallel training of a CTC
  output layer, and a Spark ML estimator/model for text-to-label encoding.
* ``voxframe.sources`` -- readers and writers: corpus tables, vocabulary JSON,
  stored audio, preprocessor bundles and the metrics history.
* ``voxframe.plans`` -- composite jobs (prepare a corpus, evaluate predictions,
  score transcripts) and table-level jobs that take a folder of parquet tables.
* ``voxframe.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers run the
    Arrow-batched helpers (audio, loss, inference) without the package being
    installed on every executor."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
