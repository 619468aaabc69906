"""starmart: declarative dimensional modelling on PySpark.

Describe dimensions and a fact table, and the library turns a flat
transaction feed into a star schema with deterministic surrogate keys,
checks keys and column limits, publishes the tables to files or a JDBC
warehouse, and answers demand questions over the result.  All heavy work
is expressed as DataFrame operations so that Catalyst plans it and the
cluster runs it.

Subpackages:

* ``sources``   -- feed schema, readers and writers (CSV, Parquet, JDBC).
* ``functions`` -- column expressions (calendar parts, text forms, geometry).
* ``operators`` -- reusable DataFrame operators (keys, lookups, runs, sketches).
* ``plans``     -- the generic star builder, warehouse rules and the models
  built on it (cash machines, orders).
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
