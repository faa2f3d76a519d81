"""flyby: Spark-native pipelines for asteroid close-approach feeds.

The feed service answers a date window with one nested JSON document whose
``near_earth_objects`` object maps each date to a list of object records.
flyby lands those documents, flattens them into bronze and silver tables,
summarises them into gold tables, keeps a keyed relational copy, and offers
audits, history and statistics over every snapshot ever fetched.

Everything is expressed with the public DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans the work and it scales out with the
data.  Sub-packages:

``functions``  column expressions (strict number and date parsing, ...)
``sources``    reading tables, landed files and the feed service
``operators``  pure DataFrame -> DataFrame transformations
``sinks``      table, file and relational writes
``plans``      end-to-end jobs that read tables from a folder
``streaming``  Structured Streaming versions of the refresh jobs
"""

__version__ = "0.1.0"
