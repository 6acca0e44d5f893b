"""Structured Streaming jobs that incrementally update tables as source files arrive.

Each job processes the files added to a source table's directory since its last run, in micro-batches
of `files_per_batch`, then stops and returns its table. Progress is checkpointed in the output
directory, so scheduled reruns and retries after a failure neither lose nor duplicate records.

Records can arrive weeks late and must still be included, so none of the jobs uses a watermark.
"""

FILES_PER_BATCH = 1000
