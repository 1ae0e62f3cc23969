"""blockface: address-range analytics on Spark.

Assigns records that carry a street address (parking tickets) to the street
segments whose house-number ranges contain them, and reports ticket counts per
segment and year.  Every step is a DataFrame transformation built from Spark's
own expressions, so Catalyst plans, prunes and distributes the work.

Layout:

* ``blockface.functions``  column expressions (blank handling, integer parsing,
  year tokens, house-number and range-bound forms, borough codes)
* ``blockface.sources``    readers for ticket and centerline tables, raw CSV
  line parsing, and the text report sink
* ``blockface.operators``  DataFrame -> DataFrame steps (cleaning, counting,
  street aliases, the address-range match, the yearly report)
* ``blockface.plans``      named jobs that read a folder of tables and return a
  result DataFrame, each with SQL that states the result where it can be stated
* ``blockface.streaming``  incremental versions of the count and report jobs
"""

from blockface.years import REPORT_YEARS

__all__ = ["REPORT_YEARS"]
