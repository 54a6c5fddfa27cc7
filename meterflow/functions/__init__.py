"""Column expressions. All use Spark built-ins, so they run entirely in the JVM."""
