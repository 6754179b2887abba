"""Jobs: the engine's operators wired to sources, state and parameters.

Every job named after a query takes ``(spark, folder)``: the folder holds the
input tables as ``<table>.parquet``. State the job writes (logs, staging,
outbox, registry versions) goes to a new folder under the session's
checkpoint directory unless a ``state_dir`` is given.
"""
