"""A motor-insurance claims warehouse and its fraud-risk analytics, built on Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
