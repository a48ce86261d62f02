"""Operators: DataFrame -> DataFrame jobs over decoded launches, actions and change rows."""
