"""DataFrame -> DataFrame operators holding the semantics of every job.

They never collect data rows and never write; runners in ``streaming`` and
jobs in ``plans`` attach them to storage.
"""
