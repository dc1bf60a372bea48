"""The award job on streams.

The logs arrive as one arrival-ordered stream of tagged records. Each micro-batch runs the
batch job's own operators on its new records and on the state that earlier ones left, and
moves outputs and state on in one version of the job's tables.
"""
