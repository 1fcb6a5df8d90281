"""Table property keys that track the progress of operations. An empty string means unset."""

# The last run whose data was fully written, and the sentinel value used while a run is writing.
STORED_RUN = "tableferry.stored_run"
UNFINISHED = "unfinished"

# The load that can be rolled back because the table it replaced is still retained.
UNDOABLE_RUN = "tableferry.undoable_run"

# Marks a history table, which a load with the wrong policy must not overwrite.
KEEPS_HISTORY = "tableferry.keeps_history"

# Identifies a type or format conversion of all partitions, until that conversion is recorded.
CONVERSION = "tableferry.widening"

# The run number of the last append and its high-water mark (the latest stored-at time it copied).
LAST_RUN_NO = "tableferry.last_run_no"
APPEND_MARK = "tableferry.mark"

# The high-water mark of an in-progress upsert.
UPSERT_MARK = "tableferry.open_mark"

# The last streaming micro-batch that started writing.
STARTED_BATCH = "tableferry.started_batch"

# The number of appends to a log position table since its last compaction.
N_APPENDS = "tableferry.n_appends"
