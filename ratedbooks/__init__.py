"""Point-in-time financial reporting on rated borrowers, built on PySpark."""

from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.session import build_session
from ratedbooks.sources.warehouse import Warehouse

__all__ = ["STANDARD_RUN", "RunParameters", "Warehouse", "build_session"]
