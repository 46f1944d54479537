"""Compositions of operators into layers, refresh jobs and catalog publishing."""
