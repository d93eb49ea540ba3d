"""tierflow: a PySpark library that turns raw CRM and ERP extracts into an analysis-ready star schema.

Layers follow the medallion pattern:

* bronze -- typed, otherwise untouched copies of the delivered extract files (:mod:`tierflow.sources`);
* silver -- cleansed tables, one per bronze table (:mod:`tierflow.plans.silver`);
* gold   -- the customer and product dimensions and the sales fact (:mod:`tierflow.plans.gold`),
  plus data-quality checks and reports built on them.

Reusable building blocks live in :mod:`tierflow.functions` (Column expressions) and
:mod:`tierflow.operators` (DataFrame -> DataFrame operators). The warehouse runs as Spark
DataFrame plans without Python workers; only the optional text operators in ``tierflow.llm`` use them.
"""

__version__ = "0.1.0"
