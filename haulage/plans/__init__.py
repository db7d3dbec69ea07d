"""Jobs: entry points that read a snapshot folder and run one operator or a chain.

Every job takes ``(spark, folder)``, where ``folder`` holds one ``<table>.parquet`` per
table, and returns a DataFrame; change and composite jobs also take ``out_dir`` and then
write their tables there, streaming jobs take ``state_dir`` for their progress.

* ``reports``   -- analytical reports, standing views and dashboards
* ``listings``  -- listings, pages, key lookups and the classified API log
* ``quality``   -- integrity and domain checks, the audit, label normalization
* ``changes``   -- status events and API calls applied to the tables
* ``outputs``   -- the validating loader, SQL views, display text, BI extracts
* ``planning``  -- demand forecast, route planning, database sync
* ``streams``   -- the streaming jobs run to the end of the available feed
* ``nightly``   -- the whole call-log replay and the nightly refresh
* ``snapshot``  -- loader and view helpers shared by the jobs above
"""
