"""End-to-end jobs.

Every public function here takes ``(spark, folder)``, reads the tables it
needs from ``folder`` and returns the job's result as a DataFrame.  Jobs that
write files write them into a fresh run folder under the session's shared
folder (see ``cellcast.session``).
"""
