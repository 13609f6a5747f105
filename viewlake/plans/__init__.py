"""Runnable jobs and report queries over one dataset folder.

Every public function here takes ``(spark, folder)``, where ``folder`` holds
the stored tables (``view_events``, ``bronze_lines``, ``silver_history`` and
``job_marks``), and returns a DataFrame.  Jobs that write put their tables in
a fresh folder under the session's checkpoint root and return what they wrote,
read back.
"""
