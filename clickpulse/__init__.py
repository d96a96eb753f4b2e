"""Engagement and dropout analytics for online-course clickstream data on Spark.

`clickpulse.operators` holds DataFrame operators, `clickpulse.plans` and
`clickpulse.streaming` the jobs that read a data folder and return results.
"""
