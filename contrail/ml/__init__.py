"""The three flight models, for speed, flight pattern and anomaly, with their features, metrics and store."""

from pyspark import cloudpickle

import contrail

# The models run Python inside tasks. Sending the library's code along spares executors an installation.
cloudpickle.register_pickle_by_value(contrail)
