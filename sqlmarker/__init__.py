"""sqlmarker: SQL homework grading and order-database analytics on Apache Spark.

The package has two halves that share one Spark session:

* relational jobs over an order database (customers, suppliers, employees,
  shippers, products, order_headers, order_details) -- the model queries that
  homework asks for, data-quality checks and reports;
* a grading pipeline that decodes uploaded SQL files, cuts them into numbered
  answers, evaluates each distinct answer text once on Spark, compares every
  result with a stored answer key without collecting rows, and returns verdicts
  as DataFrames.

Every job is expressed with the DataFrame API or Spark SQL so that Catalyst
plans it and executors do the work; the driver only submits statements.
"""

__version__ = "0.1.0"
