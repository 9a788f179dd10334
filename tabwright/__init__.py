"""Data profiling, feature engineering, model training and explainability for large tables on Spark."""

from tabwright.problem import Problem, Task
from tabwright.runtime import build_session

__all__ = ["Problem", "Task", "build_session"]
