"""Restartable streams over landed reports and loaded price rows.

Both streams use ``foreachBatch``. A batch replayed after a failure changes nothing: the
reports' logs repeat its rows, of which the read keeps one copy, and the summary's
tables hold them already.
"""
