from starmill.cli import main

main()
