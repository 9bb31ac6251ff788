"""tether: link a vendor's practitioner directory to our own users with Spark.

The library reads three inputs -- the practices table, the users table and the
log of responses from the vendor's paginated user API -- links every vendor
record to the users sharing its first name, last name, practice location and
specialty, flags recent activity on both sides, and reports, audits and exports
the result.  Every operator takes and returns Spark DataFrames or Columns, so
the same plans run on Parquet copies, JDBC tables or the live API.
"""

__all__ = ["settings"]
