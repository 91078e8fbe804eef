"""Generic DataFrame operators for preprocessing, profiling and evaluation."""
