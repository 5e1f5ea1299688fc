"""regulars: repeat-purchase analytics on Spark.

From raw order lines, a shopper dimension and a product catalogue, the library
answers who buys a second time, how soon, what those buyers are worth, how that
changes from one acquisition year to the next, and which first purchases lead
to which second ones.

Every analysis is a DataFrame function built from Spark's own operators, so the
same code runs in ``local[*]`` mode and on a cluster. The layout:

* ``regulars.sources``   - typed scans of the five star tables, loads and exports
* ``regulars.functions`` - column expressions: revenue, exact rounding, labels
* ``regulars.operators`` - reusable building blocks: purchase days, the customer
  profile, the cohort gate, baskets, dimension upkeep and data-quality checks
* ``regulars.plans``     - the reports and analyses built from those blocks
* ``regulars.streaming`` - Structured Streaming jobs over arriving order lines
"""

from regulars.spec import CohortSpec

__all__ = ["CohortSpec"]
