"""Where trips come from and where layers go.

* ``landing`` - reads landing tables and conforms them to a fleet contract.
* ``requests`` - validates month lists and resolves run requests.
* ``transfer`` - copies remote monthly files into the landing folder.
* ``lake`` - the partitioned layer tables and their partition writers.
"""
