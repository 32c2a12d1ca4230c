"""Jobs that write their results.

Each ``*_job`` takes a session, the folder of input tables and an output folder, and returns its main table as read
back from the files. All of a run's tables appear in the output folder together, as one new version of a
:class:`~eventpanel.sources.store.Store`. Without an output folder a job writes to the shared scratch folder.
"""
