# Part of the name of stored runs: raise it when a job's results change.
__version__ = "0.3.0"
