"""Structured Streaming jobs that incrementally update tables as log rows arrive.

Rows may be duplicated or arrive days late, and none may be dropped. A watermark cannot guarantee that, and
without one, operator state grows unbounded. Each job therefore stores its state in date partitions alongside
its output, and a micro-batch reads only the partitions it affects.

Every entry point processes the data available in ``<inbox_dir>/<table>`` and then exits. Rerunning it with
the same ``out_dir`` resumes from the checkpoint, after either a clean exit or a crash.
"""
