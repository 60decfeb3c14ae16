"""storelens: business analytics on order, subscription, ledger and clickstream tables, on Spark.

The package is layered:

* ``storelens.sources``   -- typed readers and writers for the raw tables, and table edits
  (update, delete, retype) expressed as DataFrame projections;
* ``storelens.functions`` -- ``Column`` helpers: missing-value markers, unit stripping,
  day/month/year text dates, Sunday-based week numbers, exact half-up ratios;
* ``storelens.operators`` -- reusable analytic operators (top rows per group, milestones,
  plan transitions, running balances, shares, funnels, coverage, data-quality checks);
* ``storelens.plans``     -- the ready-made reports, one module per business domain;
* ``storelens.streaming`` -- incremental versions of the click funnel and the ledger balances.

Every operator returns a lazy ``DataFrame`` or ``Column`` built from Spark built-ins, so Catalyst
plans the work and executors run it; nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
