from starmill.cli import main
from starmill.llm import queries

main(modules=[queries])
