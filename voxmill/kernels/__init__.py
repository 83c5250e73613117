"""Small numpy routines for the steps that are sequential by nature. Operators call them inside tasks."""
