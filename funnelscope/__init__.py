"""Sales-funnel reporting on Spark: from intake sheets and CRM data to advisor effectiveness."""

import sys

from pyspark import cloudpickle

from funnelscope.settings import BusinessRules, Period, SettingsError, SourceRules

__all__ = ["BusinessRules", "Period", "SettingsError", "SourceRules"]

# Pickle by value so the few Python functions used in tasks are serialized with them and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
