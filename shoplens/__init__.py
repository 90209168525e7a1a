"""shoplens: marketplace customer analytics as Spark DataFrame jobs.

Analyses of an online marketplace's order exports — data-quality audits,
revenue trends, category and payment rankings, purchase frequency,
recency/frequency/monetary (RFM) segmentation, cohort retention, delivery
versus satisfaction, churn flags and churn models — each written as a
function from DataFrames to a DataFrame so that Catalyst plans it and the
work is spread over the cluster.

``shoplens.sources.tables.Tables`` loads the eight exports; the modules of
``shoplens.plans`` hold the analyses; ``shoplens.jobs`` runs each of them
from an export folder.
"""

__version__ = "0.1.0"
