from tunemill.cli import main
from tunemill.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
