"""Whole jobs: each reads a data folder and returns its result DataFrame.

Every job function takes ``(spark, data_dir)`` and reads the Parquet tables
it needs from ``data_dir``.  Jobs that store tables write them below a fresh
run folder of the session's shared work root (see ``vitrine.session``).
"""


def forget_reused() -> None:
    """Drop the builds, fitted features and models that queries share in a session.

    Queries of one session reuse the stored interaction build, the fitted
    feature state and trained models of a data folder; after this call the
    next query recomputes them from its source tables.
    """
    from vitrine.plans import flow, interactions, training_data
    with interactions._LOCK:
        interactions._PREPARED.clear()
    with training_data._LOCK:
        training_data._FITTED.clear()
    with flow._LOCK:
        flow._MODELS.clear()
    with flow._ENCODED_LOCK:
        flow._ENCODED.clear()
