"""claimrisk: finding suspicious billing in health-insurance claims on Spark.

Cleans inpatient, outpatient and beneficiary tables, rolls them up into one row
of features per provider, trains and evaluates classifiers, ranks the riskiest
providers and explains each score feature by feature, all as DataFrame
transformations and MLlib pipelines.
"""

__version__ = "0.1.0"
