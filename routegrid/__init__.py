"""Origin-destination route analytics on Spark.

Rides are binned onto a grid, counted per route over sliding event-time
windows and ranked, as batch jobs (``routegrid.plans.jobs``) or streams
(``routegrid.streaming``). Operators are DataFrame-to-DataFrame functions in
``routegrid.operators``; sources and sinks live in ``routegrid.sources``.
"""
