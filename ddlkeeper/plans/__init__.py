"""Compositions of operators: the change set, collection rounds, run and script stores."""
