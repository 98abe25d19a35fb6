"""Structured Streaming jobs that incrementally update output tables as input files arrive.

Each job processes all available files, then returns its output table. Rerunning with the same ``output_dir``
resumes from the checkpoint. If ``poll_seconds`` is set, the job keeps running instead and polls for new files
at that interval.
"""
